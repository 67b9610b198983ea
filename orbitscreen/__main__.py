from orbitscreen.cli import main

main()
