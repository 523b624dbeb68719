import sys

from foodflow.cli import main

sys.exit(main())
