"""Entry point for `python -m tickledger`."""

import sys

from tickledger.cli import main

sys.exit(main())
