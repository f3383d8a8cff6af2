import sys

from stipend.cli import main

sys.exit(main())
