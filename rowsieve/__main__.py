"""Entry point for ``python -m rowsieve`` and for ``spark-submit``."""

import sys

from rowsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
