"""CLI entry point for ``python -m areapulse`` and ``spark-submit``."""

from areapulse.cli import main

if __name__ == "__main__":
    main()
