"""Entry point for `python -m gleanery`, also usable as a `spark-submit` application file."""

from gleanery.cli import main

if __name__ == "__main__":
    main()
