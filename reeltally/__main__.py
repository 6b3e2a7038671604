"""Run the command line with ``python -m reeltally``."""

import sys

from reeltally.cli import main

sys.exit(main())
