from regionfeed.cli import main

main()
