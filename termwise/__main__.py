import sys

from termwise.cli import main

sys.exit(main())
