"""Entry point for ``python -m fairlead`` and for ``spark-submit``."""

import sys

from fairlead.cli import main

if __name__ == "__main__":
    sys.exit(main())
