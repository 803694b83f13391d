import sys

from varloom.cli import main

sys.exit(main())
