import sys

from tablemimic.cli import main

sys.exit(main())
