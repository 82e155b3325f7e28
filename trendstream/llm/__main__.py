"""Entry point for the corpus CLI."""

from trendstream.llm.cli import main

if __name__ == "__main__":
    main()
