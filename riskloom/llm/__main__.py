"""Corpus CLI entry point for `python -m riskloom.llm` and `spark-submit`."""

import sys

from riskloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
