"""Entry point for ``python -m tapmart``."""

import sys

from tapmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
