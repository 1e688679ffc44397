"""Entry point for `python -m dealwright` and for `spark-submit`."""

import sys

from dealwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
