"""CLI entry point for ``python -m pathspan`` and ``spark-submit``."""

from pathspan.cli import main

if __name__ == "__main__":
    main()
