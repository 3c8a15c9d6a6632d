"""CLI entry point. Run ``python -m tickloom`` or pass this file to ``spark-submit``."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
