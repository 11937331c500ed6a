"""CLI entry point: ``python -m scorecast`` or ``spark-submit scorecast/__main__.py``."""

from scorecast.cli import main

if __name__ == "__main__":
    main()
