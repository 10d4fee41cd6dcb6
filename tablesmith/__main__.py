import sys

from tablesmith.cli import main

sys.exit(main())
