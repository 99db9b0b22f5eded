from curbline.cli import main

main()
