"""CLI entry point for ``python -m wattahead`` and ``spark-submit``."""

from wattahead.cli import main

if __name__ == "__main__":
    main()
