"""Entry point for ``python -m cabcarbon`` and ``spark-submit``."""

import sys

from cabcarbon.cli import main

if __name__ == "__main__":
    sys.exit(main())
