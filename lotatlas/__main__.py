"""CLI entry point for `python -m lotatlas` and `spark-submit lotatlas/__main__.py`."""

import sys

from lotatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
