"""``python -m loglens``: run a monitoring job from the command line."""

import sys

from loglens.plans.cli import main

sys.exit(main())
