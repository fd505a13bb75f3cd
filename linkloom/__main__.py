"""Entry point for ``python -m linkloom``. Can also be passed to ``spark-submit``."""

from linkloom.cli import main

if __name__ == "__main__":
    main()
