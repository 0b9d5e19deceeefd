"""Generate secret tagger training data: real text with synthetic credentials and hard negatives.

No corpus with labelled secrets is available, so labels come from where the secrets are injected.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import regex

# A text with the byte spans of its secrets.
LabeledText = tuple[bytes, list[tuple[int, int]]]

# In templates, <alphabet:min-max> is a random string, and <word>, <Word> and <WORD> are real words.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "caps": string.ascii_uppercase + string.digits,
    "small": string.ascii_lowercase + string.digits,
    "any": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
    "base": string.ascii_letters + string.digits + "+/",
    "sign": "!#$%&*@",
}
# Keys that are identifiable by format alone.
_API_KEY_TEMPLATES = (
    "ghp_<any:36-36> gho_<any:36-36> glpat-<url:19-19><any:1-1> sk-<any:32-48> sk_live_<any:24-32> "
    "xoxb-<digit:11-12>-<digit:12-13>-<any:24-24> xoxp-<digit:11-12>-<hex:32-32> hf_<any:34-34> "
    "npm_<any:36-36> AIza<url:34-34><any:1-1> AKIA<caps:16-16> ASIA<caps:16-16> <any:24-48> "
    "eyJ<any:20-33>.eyJ<url:30-60>.<url:30-42><any:1-1> <any:1-1><base:38-42><any:1-1>="
).split()
# Values that are identifiable as secrets only from their context.
_SECRET_VALUE_TEMPLATES = (
    "<hex:20-64> <HEX:20-64> <any:8-20> <small:10-32> <Word><digit:2-4> <word><digit:1-4><word> "
    "<Word><sign:1-1><word><digit:1-3> <any:4-6><sign:1-1><any:4-6>"
).split()
_SECRET_FIELD_NAMES = (
    "password passwd pwd DB_PASS secret client_secret token auth_token access_token api_key apiKey "
    "SECRET_KEY private_key credentials auth x-api-key"
).split()
_ASSIGNMENT_TEMPLATES = [
    '{0} = "{1}"',
    "{0} = '{1}'",
    "{0}={1}",
    "{0}: {1}",
    '"{0}": "{1}",',
    "{0} = {1}",
]
_USAGE_TEMPLATES = [
    "Authorization: Bearer {1}",
    "Basic {1}",
    "postgres://<word>:{1}@<word>.example/<word>",
]
_HARD_NEGATIVE_TEMPLATES = (
    "<word>.<digit:2-2>@mail<digit:1-1>.example.com <digit:1-16> <WORD><sign:1-3> "
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3> v<digit:1-1>.<digit:1-2>.<digit:1-2> "
    "(<digit:3-3>) 555-<digit:4-4> <digit:4-4>-<digit:2-2>-<digit:2-2> "
    "https://www.<word>.example/<word>/<word>-<digit:1-5>.html "
    "<word><Word><Word><Word> <Word><Word><digit:1-2> <WORD>_<WORD> <word>_<word>(<word>) <WORD>!! "
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12> /<word>/<word><digit:1-1>/<word>.py "
    "<word><word><word><word> <WORD><WORD><WORD> <word><sign:3-3> <word>,<word> <WORD>-<WORD>"
).split()
_BENIGN_LINE_TEMPLATES = [
    "commit <hex:7-40>",
    "checksum: <hex:32-64>",
    "id = <digit:3-9>",
    '<word> = "<word>"',
    "<word>: <Word>",
    "<word>_<word>=<digit:1-5>",
    "{0} = None",
    '{0} = ""',
    '{0} = "[REDACTED]"',
    "{0}: [REDACTED]",
    "{0}=$<WORD>",
    '{0} = os.environ["<WORD>"]',
    "{0} = <word>_<word>()",
    "the {0} <word> <word>",
]
# Fallback text for a corpus with too few lines.
_PLAIN_LINE = (
    "The service reads its settings when it starts, and reports anything unexpected."
)
_MARKER = "\0"


def generate_synthetic_files(
    lines: Sequence[str], count: int = 400, seed: int = 0
) -> list[LabeledText]:
    """Generate labelled prose and config files by mixing ``lines`` with synthetic values."""
    generator = _SyntheticFileGenerator([*lines, _PLAIN_LINE], random.Random(seed))
    return [generator.file() for _ in range(count)]


class _SyntheticFileGenerator:
    def __init__(self, lines: Sequence[str], rng: random.Random):
        self.rng = rng
        self.lines = [
            words for line in lines if (words := line.replace(_MARKER, "").split())
        ]
        self.words = [word for line in self.lines for word in line if word.isalpha()]

    def file(self) -> LabeledText:
        max_filler_words = self.rng.choice([0, 0, 3, 25])
        lines = [
            " ".join(
                [
                    *self._prose(max_filler_words),
                    self._item(),
                    *self._prose(max_filler_words),
                ]
            )
            for _ in range(self.rng.randint(1, 16))
        ]
        text, spans = b"", []
        for i, part in enumerate("\n".join(lines).encode().split(_MARKER.encode())):
            if i % 2:
                spans.append((len(text), len(text) + len(part)))
            text += part
        return text, spans

    def _item(self) -> str:
        choice = self.rng.choice
        template_groups = [
            (["{1}"], _API_KEY_TEMPLATES),
            (
                _ASSIGNMENT_TEMPLATES + _USAGE_TEMPLATES,
                _API_KEY_TEMPLATES + 3 * _SECRET_VALUE_TEMPLATES,
            ),
            (_HARD_NEGATIVE_TEMPLATES, _SECRET_VALUE_TEMPLATES),
            (_BENIGN_LINE_TEMPLATES, _SECRET_VALUE_TEMPLATES),
        ]
        ((contexts, values),) = self.rng.choices(template_groups, [2, 3, 4, 2])
        template = choice(contexts).format(
            choice(_SECRET_FIELD_NAMES), f"{_MARKER}{choice(values)}{_MARKER}"
        )
        return regex.sub(r"<(\w+)(?::(\d+)-(\d+))?>", self._fill, template)

    def _fill(self, match: regex.Match) -> str:
        kind, min_length, max_length = match.groups()
        if kind in _ALPHABETS:
            length = self.rng.randint(int(min_length), int(max_length))
            return "".join(self.rng.choices(_ALPHABETS[kind], k=length))
        apply_case = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[
            kind
        ]
        return apply_case(self.rng.choice(self.words))

    def _prose(self, max_words: int) -> list[str]:
        line = self.rng.choice(self.lines)
        start = self.rng.randrange(len(line))
        return line[start : start + self.rng.randint(0, max_words)]
