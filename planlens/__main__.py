"""Entry point for ``python -m planlens`` and ``spark-submit``."""

from planlens.cli import main

if __name__ == "__main__":
    main()
