"""``python -m ledgerflow ...`` runs the command-line jobs."""

import sys

from ledgerflow.cli import main

sys.exit(main())
