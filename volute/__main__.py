from volute.cli import main

main()
