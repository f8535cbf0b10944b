"""CLI entry point for `python -m ebbwatch` and `spark-submit ebbwatch/__main__.py`."""

from ebbwatch.cli import main

if __name__ == "__main__":
    main()
