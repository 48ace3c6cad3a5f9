"""Entry point for ``python -m feira`` and ``spark-submit``."""

import sys

from feira.cli import main

if __name__ == "__main__":
    sys.exit(main())
