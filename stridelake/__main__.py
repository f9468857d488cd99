from stridelake.cli import main

raise SystemExit(main())
