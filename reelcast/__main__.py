import sys

from reelcast.cli import main

sys.exit(main())
