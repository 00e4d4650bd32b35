"""Run as ``python -m cabcarbon.llm`` or pass this file to ``spark-submit``."""

import sys

from cabcarbon.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
