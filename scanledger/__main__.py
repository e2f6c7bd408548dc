import sys

from scanledger.cli import main

sys.exit(main())
