"""Entry point for ``python -m feedmart`` and ``spark-submit``."""

import sys

from feedmart.cli import main

sys.exit(main())
