"""Entry point for `python -m stayline` and `spark-submit`."""

import sys

from stayline.cli import main

sys.exit(main())
