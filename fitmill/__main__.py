import sys

from fitmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
