"""Entry point for ``python -m linkloom.llm``. Can also be passed to ``spark-submit``."""

from linkloom.llm.cli import main

if __name__ == "__main__":
    main()
