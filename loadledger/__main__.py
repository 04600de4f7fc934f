"""Entry point for ``python -m loadledger`` and ``spark-submit``."""

from loadledger.cli import main

if __name__ == "__main__":
    main()
