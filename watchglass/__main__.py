from watchglass.cli import main

main()
