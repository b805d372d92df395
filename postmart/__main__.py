import sys

from postmart.cli import main

sys.exit(main())
