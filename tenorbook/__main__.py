"""Entry point for ``python -m tenorbook`` and ``spark-submit``."""

import sys

from tenorbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
