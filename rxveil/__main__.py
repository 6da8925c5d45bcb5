"""Entry point for ``python -m rxveil`` and for spark-submit."""

import sys

from rxveil.cli import main

sys.exit(main())
