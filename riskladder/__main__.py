from riskladder.cli import main

main()
