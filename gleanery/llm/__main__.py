"""CLI entry point for the corpus jobs: `python -m gleanery.llm`."""

from gleanery.cli import main
from gleanery.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
