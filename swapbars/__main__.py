from swapbars.cli import main

main()
