import sys

from lakeshift.cli import main

sys.exit(main())
