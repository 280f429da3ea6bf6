from custory.cli import main

raise SystemExit(main())
