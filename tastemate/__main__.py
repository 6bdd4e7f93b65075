"""Entry point for ``python -m tastemate``."""

import sys

from tastemate.cli import main

if __name__ == "__main__":
    sys.exit(main())
