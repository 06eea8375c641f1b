"""CLI entry point for `python -m duebook` and `spark-submit duebook/__main__.py`."""

from duebook.cli import main

if __name__ == "__main__":
    main()
