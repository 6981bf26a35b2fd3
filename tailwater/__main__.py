import sys

from tailwater.cli import main

sys.exit(main())
