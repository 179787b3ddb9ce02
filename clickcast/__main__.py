"""Entry point for ``python -m clickcast`` and ``spark-submit``."""

from clickcast.cli import main

if __name__ == "__main__":
    main()
