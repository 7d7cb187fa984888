from plotsift.cli import main

raise SystemExit(main())
