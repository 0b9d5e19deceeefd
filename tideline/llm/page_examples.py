"""Generate training pages for the line labeller.

Labels are only available at document level, so lines from good documents are labelled as content
and lines from bad ones as boilerplate. Pages combine both kinds with synthetic menus and footers,
so that the model also sees transitions between content and boilerplate.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

# One (line, is_content) pair per line of a page.
Page = list[tuple[str, bool]]

# Navigation links and notices typical of web page boilerplate.
_NAV_LINKS = (
    "Home, About us, Contact, Login, Sign up, Search, Menu, Privacy policy, Terms of use, Cookies, "
    "Subscribe, Share, Next, Previous, Read more, Sitemap, Help, News, Shop, Cart, Page 2"
).split(", ")
_NOTICES = [
    "Copyright 2020 Example Ltd. All rights reserved.",
    "We use cookies to improve this site. Accept all cookies",
    "Please enable JavaScript to continue.",
    "Click here to subscribe to our newsletter!",
    "Posted 2020-01-31 12:00 | 14 comments",
]
_SEPARATORS = [" | ", " > ", " * ", " - ", " ", "\n"]
# Vocabulary for the synthetic pages, which keep the model usable when few documents are labelled.
_PLAIN_WORDS = (
    "the of and to in a is that for it was on with as by river town market winter people began "
    "between several morning building question remained although different government understand"
).split()
_SYNTHETIC_PAGE_COUNT = 300
_MAX_LINES = 40


def generate_training_pages(
    labelled: Sequence[tuple[str, bool]], seed: int = 0
) -> list[Page]:
    """Return one page per ``(text, is_good)`` example, plus a fixed number of synthetic pages."""
    rng = random.Random(seed)
    synthetic = [
        _generate_synthetic_text(rng, good=i % 3 > 0)
        for i in range(_SYNTHETIC_PAGE_COUNT)
    ]
    bodies = [
        _sample_excerpt(rng, _label_lines(*example), _MAX_LINES)
        for example in [*labelled, *synthetic]
    ]

    def sample_header_or_footer() -> Page:
        draw = rng.random()
        if draw < 0.25:
            return _generate_boilerplate(rng)
        return _sample_excerpt(rng, rng.choice(bodies), 5) if draw < 0.35 else []

    return [
        sample_header_or_footer() + body + sample_header_or_footer() for body in bodies
    ]


def _label_lines(text: str, is_content: bool) -> Page:
    return [
        (line, is_content) for line in text.split("\n") if re.search(r"[^ \t-\r]", line)
    ]


def _sample_excerpt(rng: random.Random, page: Page, max_lines: int) -> Page:
    start = rng.randint(0, max(len(page) - max_lines, 0))
    return page[start : start + max_lines]


def _generate_boilerplate(rng: random.Random) -> Page:
    menu = rng.choice(_SEPARATORS).join(rng.sample(_NAV_LINKS, rng.randint(2, 12)))
    return _label_lines(
        "\n".join([menu, *rng.sample(_NOTICES, rng.randint(0, 2))]), False
    )


def _generate_synthetic_text(rng: random.Random, good: bool) -> tuple[str, bool]:
    """Generate optionally punctuated sentences, applying one type of corruption unless ``good``."""

    def generate_sentence() -> list[str]:
        sentence = " ".join(rng.choices(_PLAIN_WORDS, k=rng.randint(2, 22)))
        return (sentence.capitalize() + "." if is_punctuated else sentence).split()

    corruptions = [
        lambda words: rng.choice([" | ", " > "]).join(words),
        lambda words: " ".join(words).upper() + "!!!",
        lambda words: " ".join(
            word + rng.choice("#*$%&") * rng.randint(1, 3) for word in words
        ),
        lambda words: " ".join(str(rng.randrange(10_000)) for _ in words),
        lambda words: " ".join(words[:2] * len(words)),
    ]
    is_punctuated = rng.random() < 0.7
    render = " ".join if good else rng.choice(corruptions)
    lines = [
        render([word for _ in range(n_sentences) for word in generate_sentence()])
        for n_sentences in rng.choices([1, 1, 2, 4, 8], k=rng.randint(1, 8))
    ]
    return "\n".join(lines), good
