"""Entry point for ``python -m tideline`` and for ``spark-submit``."""

from tideline.cli import main

if __name__ == "__main__":
    main()
