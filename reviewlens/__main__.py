"""``python -m reviewlens``: see :mod:`reviewlens.cli`."""

import sys

from reviewlens.cli import main

sys.exit(main())
