"""CLI entry point for ``python -m snaptide`` and ``spark-submit``."""

from snaptide.cli import main

if __name__ == "__main__":
    main()
