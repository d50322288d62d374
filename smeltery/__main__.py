from smeltery.cli import main

main()
