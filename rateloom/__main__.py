"""Entry point for ``python -m rateloom`` and for ``spark-submit``."""

from rateloom.cli import main

if __name__ == "__main__":
    main()
