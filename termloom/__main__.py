"""CLI entry point. Run ``python -m termloom``, or pass this file to ``spark-submit``."""

from termloom.cli import main

if __name__ == "__main__":
    main()
