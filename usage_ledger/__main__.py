from usage_ledger.cli import main

raise SystemExit(main())
