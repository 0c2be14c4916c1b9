from stocktally.cli import main

raise SystemExit(main())
