"""Entry point for ``python -m trendstream`` and ``spark-submit``."""

from trendstream.cli import main

if __name__ == "__main__":
    main()
