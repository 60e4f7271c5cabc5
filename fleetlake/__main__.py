"""Entry point for `python -m fleetlake` and `spark-submit`."""

import sys

from fleetlake.cli import main

sys.exit(main())
