from ordersieve.cli import main

raise SystemExit(main())
