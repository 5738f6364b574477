from showledger.cli import main

main()
