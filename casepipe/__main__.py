"""Entry point for `python -m casepipe` and `spark-submit`."""

import sys

from casepipe.cli import main

if __name__ == "__main__":
    sys.exit(main())
