"""Entry point for ``python -m skytally`` and for spark-submit."""

import sys

from skytally.cli import main

if __name__ == "__main__":
    sys.exit(main())
