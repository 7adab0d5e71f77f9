"""Entry point for ``python -m tickbook`` and ``spark-submit``."""

from tickbook.cli import main

if __name__ == "__main__":
    main()
