"""CLI entry point for `python -m dealflow`, also usable as the `spark-submit` application file."""

import sys

from dealflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
